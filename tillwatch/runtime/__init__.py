"""What jobs need from the cluster: a session, shared scratch space and a few file calls."""
