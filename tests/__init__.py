"""Test suite for the library. Tests that need the sample tables read them from the folder set in TEST_DATA_DIR."""
