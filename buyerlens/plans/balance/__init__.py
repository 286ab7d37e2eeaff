"""Jobs that report class balance per day and window, and training set sizes."""
