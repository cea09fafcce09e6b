"""Generic DataFrame operators, independent of any specific table or storage location."""
