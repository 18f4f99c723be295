"""What the jobs need from the cluster: a session, a shared folder and room to run side by side."""
