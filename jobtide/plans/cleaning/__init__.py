"""Individual cleaning steps between the bronze layer and the fact table."""
