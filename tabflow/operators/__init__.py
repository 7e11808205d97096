"""DataFrame operators: profiles, quantiles, joins, imputation, features,
splits, encoding and model fitting, metrics."""
