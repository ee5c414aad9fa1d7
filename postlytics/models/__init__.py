"""Models trained on posts: classifiers, a likes baseline, forecasting, tag recommendation and topic models."""
