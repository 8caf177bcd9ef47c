"""Building, cataloguing, querying and maintaining the star schema."""
