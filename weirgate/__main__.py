from weirgate.cli import main

main()
