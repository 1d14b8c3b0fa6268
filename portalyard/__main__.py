from portalyard.cli import main

main()
