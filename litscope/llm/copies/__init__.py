"""Document-level exact and near-duplicate detection."""
