"""Job entry points. Each takes input and output locations, writes its tables and returns the main one."""
