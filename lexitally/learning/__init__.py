"""Models trained on word counts.

Document and word data stays distributed. Only a fixed-size model is collected to the driver between
passes, such as ten cluster centroids or a covariance matrix of the vocabulary.
"""
