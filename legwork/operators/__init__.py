"""DataFrame-to-DataFrame operators: cleaning, features, reports and analyses."""
