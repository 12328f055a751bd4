"""Product costing: effective-dated standard costs and the variances used to derive actual cost."""
