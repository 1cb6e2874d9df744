"""Contact consolidation jobs: member and subscriber lists, cell numbers, outreach."""
