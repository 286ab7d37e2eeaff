"""Jobs that build the train, validation and test sets."""
