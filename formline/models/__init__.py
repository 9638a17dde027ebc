"""MLlib models: boosted trees for predicting winners and a regression over finishing classes."""
