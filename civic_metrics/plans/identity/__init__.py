"""Digital identities: official weekly counts per provider, and a detailed but incomplete sample."""
