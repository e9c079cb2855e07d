"""Storage for intermediate and persistent results. Nothing here deletes or overwrites a file."""
