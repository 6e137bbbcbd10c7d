"""Reading the layers, landed payloads and the weather service."""
