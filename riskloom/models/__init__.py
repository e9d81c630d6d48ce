"""Default risk models, trained on the cluster from the feature matrix to score the submission."""
