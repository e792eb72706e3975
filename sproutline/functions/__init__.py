"""Native column expressions that take and return columns and run entirely in the JVM."""
