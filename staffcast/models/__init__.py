"""Components with fitted state: univariate models, feature preprocessing and classifiers."""
