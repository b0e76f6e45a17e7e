"""Column expressions. They start no job and run entirely inside the JVM."""
