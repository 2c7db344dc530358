"""Row-level rules, written as Spark SQL expressions over named columns."""
