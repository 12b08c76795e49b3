"""Jobs: each takes a session and the folder of delivered tables and returns
the DataFrame it computes, publishing tables where the job is a load."""
