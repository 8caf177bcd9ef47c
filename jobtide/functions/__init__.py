"""Column expressions that use only Spark built-in functions and work with ANSI mode on or off."""
