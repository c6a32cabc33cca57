"""Plans: feed loads, data-quality reports and business reports built from the operators."""
