"""Reports, feature matrices and model jobs built from the operators."""
