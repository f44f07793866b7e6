"""Writers for keyed and date-partitioned tables, delimited files, quarantines and search indexes."""
