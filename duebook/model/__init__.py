"""The payment-probability model: features, splits, preprocessing, training, selection and explanation."""
