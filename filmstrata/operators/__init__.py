"""Generic DataFrame operators, independent of the movie domain and the storage layer."""
