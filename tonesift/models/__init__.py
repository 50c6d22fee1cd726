"""Binary text classifiers, with model loading and validation."""
