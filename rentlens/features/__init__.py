"""Feature engineering for curated listings: encoding, splitting and scaling."""
