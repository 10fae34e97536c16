"""Models trained on the reports. Each has one function to build its training examples and one to fit the model."""
