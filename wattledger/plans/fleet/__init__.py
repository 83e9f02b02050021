"""Reports on the fleet: its history, capacity, projects, owners and sites."""
