"""Late-delivery risk model: features, split, preprocessing, training and scoring."""
