"""Column expressions that use only built-in functions and work with ANSI mode on or off."""
