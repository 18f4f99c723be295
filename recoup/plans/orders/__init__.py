"""Order outcomes, reviewers and acceptance rates."""
