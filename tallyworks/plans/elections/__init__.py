"""County results of the 2020 election, extracted from stored pages and compared with those of 2016."""
