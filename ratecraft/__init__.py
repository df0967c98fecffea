"""ratecraft: auto-insurance pricing data preparation and model evaluation on Spark.

The library values insured vehicles with per-segment depreciation GLMs, links
policies that share vehicles into superpolicies, builds loss-cost balanced
folds, encodes features, trains Tweedie boosted trees and reports lift, data
quality and table differences. Every operation is a DataFrame transformation
so that Catalyst plans it and the cluster executes it.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
