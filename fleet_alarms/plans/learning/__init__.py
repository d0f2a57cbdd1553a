"""Machine learning jobs that train on alarm history."""
