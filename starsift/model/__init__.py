"""The TF-IDF and logistic-regression classifier: training, model selection and explanation."""
