"""Generic DataFrame operators that work on any table and contain no accounting logic."""
