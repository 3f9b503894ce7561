"""Generic DataFrame operators that are independent of the student domain and work on any columns."""
