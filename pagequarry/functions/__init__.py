"""Column expressions composed of Spark built-in functions, so they run entirely in the JVM."""
