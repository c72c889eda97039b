"""Column expressions composed of built-in Spark functions, which run entirely in the JVM."""
