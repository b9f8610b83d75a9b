"""Point-in-time features as of loan origination, and the labelled training set built from them."""
