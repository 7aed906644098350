"""DataFrame transformations: detections, reports and their building blocks."""
