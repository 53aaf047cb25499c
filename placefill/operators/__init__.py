"""General-purpose DataFrame operators that Spark lacks. All of them stay parallel under heavy key skew."""
