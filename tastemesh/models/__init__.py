"""Models trained on the rating matrix: biases, latent factors, SVD, clustering and regression."""
