"""Models beyond additive effects: latent factors, catalogue features and ensembles."""
