"""Extract a shop's product reviews from previously scraped HTML pages."""
