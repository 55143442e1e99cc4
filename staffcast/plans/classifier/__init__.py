"""The provider-level classifier: training table, variable treatment, fitting, evaluation."""
