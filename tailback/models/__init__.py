"""Models trained on historical data. Each holds out the last week from training and generates predictions for it."""
