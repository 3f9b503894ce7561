"""Student record processing jobs, built on DataFrames and stores."""
