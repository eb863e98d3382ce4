"""Models learnt from survey samples. All are fitted by aggregations or MLlib, over all of the data."""
