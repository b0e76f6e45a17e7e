"""MLlib jobs for fraud detection, classification and segmentation on payment data."""
