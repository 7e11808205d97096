"""Jobs built from the operators: the passenger survival model and the
document quality model."""
