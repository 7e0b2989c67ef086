"""Statistical and machine learning models beyond the weekly-mean baseline."""
