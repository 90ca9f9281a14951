"""Business reviews: rating statistics and star rating prediction from review text."""
