"""Jobs that validate uploaded attendance files, load them into three related tables and back out imports."""
