"""Newsletter metrics for the digitisation campaign, and traffic metrics for the campaign and community websites."""
