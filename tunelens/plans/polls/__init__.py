"""Play extraction and analytics for music service polls."""
