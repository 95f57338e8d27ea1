"""DataFrame operators that Spark lacks, each designed to handle heavy data skew."""
