SELECT role, component, size FROM components
