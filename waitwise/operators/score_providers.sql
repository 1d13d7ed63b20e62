SELECT * FROM provider_scores
